"""Jobs that profile the raw extracts to support each data cleaning decision."""
