"""Sources: stored event tables, raw log formats and landing directories."""
