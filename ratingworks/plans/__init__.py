"""Jobs: the end-to-end rating study and one function per published table."""
