"""DataFrame operators: cleaning, daily aggregates, panels, windows and reports."""
