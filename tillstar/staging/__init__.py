"""String-typed staging tables that hold validated rows before the warehouse load."""
