"""Jobs that process the manually edited monthly sheets."""
