"""Jobs that process uploaded menus and their OCR output."""
