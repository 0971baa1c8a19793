"""Reports that supplement the weekly dashboard, implemented as DataFrame transformations."""
