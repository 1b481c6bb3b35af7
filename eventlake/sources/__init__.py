"""Sources: raw feed tables, zipped feed archives, code-list files and file lists."""
