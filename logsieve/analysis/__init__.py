"""Reports on rules, logs, messages and tasks, implemented as DataFrame transformations."""
