"""tidydesk: service-ticket workbooks to a clean, linked customer model and reports, on Spark.

The library is a set of DataFrame and Column functions:

- ``tidydesk.sources``: declared-schema readers for decoded sheets, the client master and the
  region list, plus table writers.
- ``tidydesk.functions``: per-value rules (whitespace, title case, phones, dates, turnaround,
  region similarity, stable identifiers, report labels) as native Spark expressions.
- ``tidydesk.operators``: relational steps (merge sheets, clean and deduplicate, repair
  turnaround, link to clients, assign IDs, check keys, reports).
- ``tidydesk.plans``: whole jobs that chain the operators and store tables.
- ``tidydesk.streaming``: incremental ingest of sheets as they are delivered.
"""

from tidydesk.params import RunParams

__all__ = ["RunParams"]
