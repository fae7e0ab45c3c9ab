"""DataFrame -> DataFrame operators shared by the jobs in ``streamtables.plans``."""
