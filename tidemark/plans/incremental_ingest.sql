-- The run rows of one ingestion over the stored tables.
{ingestion_summary}
