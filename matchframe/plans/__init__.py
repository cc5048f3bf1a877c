"""Jobs grouped by domain. Each package's `queries` module runs its jobs on a data folder."""
