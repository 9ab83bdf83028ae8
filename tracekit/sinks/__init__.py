"""Writers of text and partitioned outputs, with helpers to read them back in order."""
