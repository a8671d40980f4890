"""DataFrame -> DataFrame transforms; none of them touches storage."""
