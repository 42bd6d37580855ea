"""Views of the study's intermediate results, for tracing the lineage of published metrics."""
