"""Applications: each reads input locations and publishes tables, and can run on its own
with ``python -m quarry.jobs.<name> --help``. Reruns replace every output."""
