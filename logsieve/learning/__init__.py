"""Models trained on logs and messages to cover cases that hand-written rules miss."""
