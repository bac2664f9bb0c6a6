"""Personal data in text: exact patterns, and a semi-Markov conditional random field for what they miss.

The field cuts a stretch of text into segments, each either one plain token or an entity of at most
MAX_TOKENS tokens. A candidate segment is scored by features of the whole span, such as its count of
digits, the marks between them and the word before it. Dynamic programming over the segments then
chooses all boundaries and types together. Only stretches around digits and address marks are cut.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from dataclasses import dataclass, field
from math import exp, log

KINDS = ("email", "ip", "card", "phone", "secret")
MAX_TOKENS = 16

Span = tuple[str, int, int]

_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right doubled, digits added up, a multiple of 10."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card numbers and phone numbers by exact pattern: (kind, start, end) in order.

    Matches do not overlap within a kind. Each pattern takes time in proportion to the text.
    """
    spans: list[Span] = []
    if "@" in text:
        free = 0
        for match in _AT.finditer(text):
            # The part before the @ is read backwards, so long words are not tried from every letter.
            start = match.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                spans.append(("email", start, match.end()))
                free = match.end()
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() < 40 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_TOKEN = re.compile(r"[^\W_]+|\s+|.", re.DOTALL)
_CUE = re.compile(r"(?i)(token|key|secret|password|phone|tel|call|mobile|mail|card)\W{0,5}$")
#: What a stretch is cut around: runs of digits and marks, long mixes of letters and digits, address marks.
_TRIGGER = re.compile(r"[0-9][0-9 ().-]{5,60}[0-9]|(?<![0-9a-zA-Z])[0-9a-zA-Z]{16,}+|[\[(]at[\])]")
AROUND = 40


def features(span: str, before: str) -> list[str]:
    """What is seen of a whole candidate span and the text just before it."""
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    cue = _CUE.search(before)
    found = [
        "any", f"digits {min(digits, 20)}", f"letters {min(letters, 12) // 3}", f"dots {min(span.count('.'), 4)}",
        f"marks {''.join(sorted({c for c in span if not c.isalnum()}))[:6]}", f"ends {span[0].isdigit()} {span[-1].isdigit()}",
        f"cue {cue[1].lower() if cue else ''}", f"glued {before[-1:].isalnum() or before[-1:] in {'.', '-'}}",
    ]
    if 12 <= digits <= 19 and not letters:
        found.append(f"luhn {passes_luhn(_digits(span))}")
    if span.isalnum() and digits and letters:
        found.append(f"mixed {min(len(span) // 8, 5)}")
    if not letters:
        found.append("groups " + "-".join(str(len(g)) for g in re.findall(r"\d+", span)[:5]))
    if "at" in span[1:-1]:
        found.append(f"spelled {bool(re.search(r'[\[(]at[\])]', span))}")
    return found


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(v - top) for v in values))


@dataclass
class SemiMarkovField:
    weights: dict[str, dict[str, float]] = field(default_factory=lambda: {kind: defaultdict(float) for kind in KINDS})

    def candidates(self, text: str) -> tuple[int, dict[int, list[tuple[int, int, int, list[str]]]]]:
        """Number of tokens, and by end token the candidates (first token, start, end, features)."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        found: dict[int, list] = defaultdict(list)
        for i, (start, _) in enumerate(tokens):
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                end = tokens[j][1]
                span = text[start:end]
                if text[end - 1].isalnum() and end - start >= 7 and (any(c.isdigit() for c in span) or "at" in span[1:-1]):
                    found[j + 1].append((i, start, end, features(span, text[max(0, start - 16) : start])))
        return len(tokens), found

    def score(self, kind: str, seen: list[str]) -> float:
        weights = self.weights[kind]
        return sum(weights.get(f, 0.0) for f in seen)

    def decode(self, text: str) -> list[Span]:
        """The entities of the best segmentation; plain tokens score 0."""
        n, ending = self.candidates(text)
        best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)]
        for j in range(1, n + 1):
            options = [(best[j - 1][0], j - 1, None)]
            options += [(best[i][0] + self.score(k, seen), i, (k, start, end)) for i, start, end, seen in ending.get(j, ()) for k in KINDS]
            best.append(max(options, key=lambda o: o[0]))
        spans, j = [], n
        while j:
            _, i, span = best[j]
            spans += [span] if span else []
            j = i
        return spans[::-1]

    def learn(self, text: str, true: set[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segmentation, by forward and backward sums."""
        n, ending = self.candidates(text)
        edges = [(i, j, k, self.score(k, seen), (k, start, end) in true, seen) for j, c in ending.items() for i, start, end, seen in c for k in KINDS]
        into, out = defaultdict(list), defaultdict(list)
        for i, j, _, value, *_ in edges:
            into[j].append((i, value))
            out[i].append((j, value))
        forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            forward[j] = _log_sum([forward[j - 1], *(forward[i] + v for i, v in into[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = _log_sum([backward[i + 1], *(backward[j] + v for j, v in out[i])])
        for i, j, kind, value, right, seen in edges:
            step = rate * (right - exp(forward[i] + value + backward[j] - forward[n]))
            if abs(step) > 1e-4:
                for f in seen:
                    self.weights[kind][f] += step


def made_up_examples(count: int, seed: int = 0) -> list[tuple[str, set[Span]]]:
    """Invented sentences with invented entities and with numbers that are no personal data."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abdeghilmnorstu") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        digits = number(15)
        last = next(d for d in "0123456789" if passes_luhn(digits + d))
        return rng.choice(["{}{}{}{}", "{} {} {} {}", "{}-{}-{}-{}"]).format(digits[:4], digits[4:8], digits[8:12], digits[12:] + last)

    makers = {
        "email": lambda: f"{word()}.{word()} {rng.choice(['[at]', '(at)'])} {word()} {rng.choice(['[dot]', '(dot)'])} com",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}"]),
        "secret": lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([32, 40, 64]))),
    }
    plain = [
        lambda: f"{rng.randint(1900, 2040)}-{number(2)}-{number(2)}", lambda: f"{number(2)}.{number(2)}.{rng.randint(1900, 2040)}",
        lambda: f"{number(1)}.{number(1)}.{number(2)}", lambda: number(rng.randint(3, 11)), lambda: f"{rng.randint(1900, 2000)}-{rng.randint(2000, 2040)}",
        lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}", lambda: f"{number(2)},{number(3)},{number(3)}.{number(2)}",
        lambda: f"{number(3)} {number(3)} {number(3)}", lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40)), lambda: f"{number(1)} {number(1)} {number(2)} {number(2)}",
    ]
    examples = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rng.randint(1, 3))) + " ", set()
        if rng.random() < 0.5:
            kind = rng.choice(KINDS)
            text += f'{rng.choice(["token", "key", "secret", "password"])} = "' if kind == "secret" else rng.choice(["", "", "call ", "card "] if kind != "email" else ["mail "])
            value = makers[kind]()
            spans.add((kind, len(text), len(text) + len(value)))
            text += value + ('"' if kind == "secret" else rng.choice(["", ".", "!!", ","]))
        else:
            text += rng.choice(plain)()
        examples.append((text + " " + word(), spans))
    return examples


def train_field(examples: int = 600, rounds: int = 4) -> SemiMarkovField:
    model = SemiMarkovField()
    for r in range(rounds):
        for text, spans in made_up_examples(examples):
            model.learn(text, spans, 0.3 / (1 + r))
    return model


def find_spans(text: str | None, model: SemiMarkovField) -> tuple[list[Span], list[Span]]:
    """The spans found by pattern, and these with what the field adds elsewhere. A null text has none."""
    text = text or ""
    exact = pattern_spans(text)
    added: list[Span] = []
    stretches: list[list[int]] = []
    for match in _TRIGGER.finditer(text):
        if match[0].isalpha():
            continue
        if not stretches or match.start() - AROUND > stretches[-1][1]:
            stretches.append([max(0, match.start() - AROUND), 0])
        stretches[-1][1] = match.end() + AROUND
    for begin, end in stretches:
        for kind, start, stop in model.decode(text[begin:end]):
            span = kind, begin + start, begin + stop
            if all(span[2] <= s or span[1] >= e for _, s, e in exact if s < end and e > begin):
                added.append(span)
    return exact, in_order(exact + added)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of spans that overlap, one covers all."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
