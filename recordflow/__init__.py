"""recordflow: flatten related tables into one record per entity and migrate
batches of event replies, with plain Spark DataFrame operations.

Sub-packages:

- ``sources``: declared table schemas, delimited and JSON-lines readers and
  writers, compressed archives and publishing.
- ``functions``: column expressions (date parsing, strict integer parsing,
  text normalisation, archive time keys, labelled field rendering).
- ``operators``: reusable table operators (ordered list roll-ups, latest row
  per key, keyed merges, an expiring key-value store, connected components,
  bounded chunking of large groups).
- ``plans``: the jobs themselves (study documents and study reports, reply
  analytics, the event lookup, reply migration and the batch ledger).
- ``streaming``: Structured Streaming versions of the reply jobs.
"""

__version__ = "0.1.0"
