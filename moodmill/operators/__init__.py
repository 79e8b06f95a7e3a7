"""DataFrame transformations shared by batch jobs, reports and streams."""
