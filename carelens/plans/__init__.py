"""Join paths shared by the reports."""
