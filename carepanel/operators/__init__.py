"""DataFrame operators: column harmonising, spreadsheet layout, fiscal
roll-ups, apportioning and joins."""
