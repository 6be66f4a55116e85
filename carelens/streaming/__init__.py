"""Change logs fed by the address and stock-update feeds, as batch jobs and as streams."""
