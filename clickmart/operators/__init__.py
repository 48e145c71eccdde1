"""Table operators: staging, sessions, items, categories, calendar, reshaping and checks."""
