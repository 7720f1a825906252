"""Row builders and writers for viewer and interchange formats."""
