"""ledgermatch: nostro reconciliation on Spark.

Matches a bank's general-ledger cash entries against the statement lines its
correspondent banks send, and reports on what did and did not match. Every job
is a DataFrame plan; nothing is collected to the driver.

Subpackages:

* ``functions`` - column expressions: amount and date reading, debit/credit
  classification, banner text.
* ``sources`` - readers for the landed tables, CSV feeds and ledger workbooks,
  and the sinks that write results.
* ``operators`` - reusable DataFrame operators: enrichment, the two matchers,
  report aggregates, statements, data-quality checks, sketches, graph grouping.
* ``plans`` - end-to-end jobs over a folder of landed tables.
* ``streaming`` - Structured Streaming versions of landing and matching.
"""

SIDE_GL = "NOSTRO_GL"
SIDE_SWIFT = "NOSTRO_SWIFT"
SIDES = (SIDE_GL, SIDE_SWIFT)
