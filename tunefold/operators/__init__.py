"""DataFrame transformations composed by the jobs in :mod:`tunefold.plans`."""
