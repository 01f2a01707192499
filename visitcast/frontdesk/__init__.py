"""The front-desk calendar: entries, staff actions, grids and split slots."""
