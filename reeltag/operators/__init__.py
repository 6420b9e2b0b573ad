"""DataFrame transformations, from parsing raw dumps to building error reports."""
