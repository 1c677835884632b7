"""Models of a movie's daily revenue, trained and applied with Spark aggregations and windows."""
