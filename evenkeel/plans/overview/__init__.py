"""Reports that span both networks, or apply the same measures to any other table."""
