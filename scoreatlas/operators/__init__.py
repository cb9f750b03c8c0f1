"""DataFrame-to-DataFrame operators, the building blocks of every query and job."""
