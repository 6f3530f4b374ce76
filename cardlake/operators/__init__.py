"""DataFrame transformations shared by the jobs: decoding, joins, ordering and graphs."""
