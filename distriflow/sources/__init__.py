"""Feed schemas, readers, curation of uploads and sinks."""
