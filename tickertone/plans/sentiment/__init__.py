"""Jobs that score news sentiment and analyze how it relates to prices."""
