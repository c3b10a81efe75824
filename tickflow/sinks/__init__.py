"""Writers: the tick table, CSV export, landed objects and batched database inserts."""
