"""DataFrame-to-DataFrame operators over the parsed feeds."""
