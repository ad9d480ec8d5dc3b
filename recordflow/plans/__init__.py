"""The jobs: study documents and reports, reply analytics, the event lookup,
migration, the batch ledger and the attendance forecast, with their runners
(``*_jobs``) and expected-result SQL (``*_sql``)."""
