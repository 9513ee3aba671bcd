"""DataFrame -> DataFrame operators: ingest, tag repair, classification, allocation, versions, fleet and reports."""
