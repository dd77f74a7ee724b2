"""Reading raw exports, CSV import and export, the versioned table store and keyed tables."""
