"""Loading the CSV feed and compacting the upload log."""
