"""Writers: stage text layouts, idempotent counter tables, keyed history tables,
relational tables and publish-subscribe channels."""
