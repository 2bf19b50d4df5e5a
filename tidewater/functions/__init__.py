"""Column expressions shared by the jobs. All run inside whole-stage codegen."""
