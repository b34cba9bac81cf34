"""Writers: the archive store, manifest files and exported files."""
