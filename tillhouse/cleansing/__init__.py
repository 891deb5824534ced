"""Business rules for each feed, implemented as transforms shared by batch jobs, streams and reports."""
