"""Text rules as native Spark expressions: outer whitespace, title case, names and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.schemas import CANONICAL_COLUMNS

# Unicode white space plus the separators U+001C..U+001F, as Python's str.strip() removes them.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_WHITESPACE_RUN = rf"(?U){WHITESPACE_CLASS}+"
# The same characters listed one by one, for trimming without a regular expression: tab to
# carriage return, the four separators, space, next line, no-break space, ogham space, the
# en quad to hair space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder names that mean "no name", compared in lower case after stripping.
NAME_PLACEHOLDERS = ("", "nan", "none", "null")
UNKNOWN = "Unknown"

# Header spellings renamed to their business names after camel-casing.
HEADER_RENAMES = {"tat": "turnaroundTime", "dob": "dateOfBirth"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines, no-break spaces included).

    Inner white space is kept, NULL stays NULL and text that becomes empty stays empty.
    Plain ``trim`` removes only spaces, so the full set of white-space characters is given.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter of every run of letters and lower-case the rest.

    A letter that follows any non-letter starts a new run, so ``o'brien`` gives ``O'Brien`` and
    ``3rd`` gives ``3Rd``. ``initcap`` only starts words after a space, so a space is inserted
    after every non-letter, ``initcap`` is applied, and the inserted spaces are removed again.
    Text where every letter run starts the text or follows a plain space (most text) takes
    ``initcap`` alone. Every step is a built-in expression that stays inside generated code.
    """
    s = _col(c)
    spaced = F.regexp_replace(s, r"(\P{L})", "$1 ")
    slow = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    return F.when(s.rlike(r"[^\p{L} ]\p{L}"), slow).otherwise(F.initcap(s))


def clean_name(c: Column | str) -> Column:
    """Strip a customer name; NULL, empty and placeholder names become ``Unknown``.

    Other names are title-cased.
    """
    stripped = strip_text(c)
    return (
        F.when(_col(c).isNull() | F.lower(stripped).isin(*NAME_PLACEHOLDERS), F.lit(UNKNOWN))
        .otherwise(title_case(stripped))
    )


def camel_header(c: Column | str) -> Column:
    """Lower camel case of a header: first word lower-cased, later words capitalised, joined."""
    words = F.split(strip_text(c), _WHITESPACE_RUN)
    first = F.lower(F.element_at(words, 1))
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    tail = F.array_join(
        F.transform(rest, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(w.substr(F.lit(2), F.length(w))))),
        "",
    )
    return F.concat(first, tail)


def clean_header(c: Column | str) -> Column:
    """Clean column name of a raw header text.

    Camel-case it, rename ``tat`` and ``dob``, and give a result that equals a canonical
    column name ignoring case the canonical spelling (``LogDate`` gives ``logDate``).
    """
    camel = camel_header(c)
    renames = F.create_map(*[F.lit(x) for kv in HEADER_RENAMES.items() for x in kv])
    renamed = F.coalesce(F.try_element_at(renames, camel), camel)
    canonical = F.create_map(*[F.lit(x) for name in CANONICAL_COLUMNS for x in (name.lower(), name)])
    return F.when(_col(c).isNotNull(), F.coalesce(F.try_element_at(canonical, F.lower(renamed)), renamed))
