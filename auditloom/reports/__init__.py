"""Database usage reports covering logins, hosts, access times and load."""
