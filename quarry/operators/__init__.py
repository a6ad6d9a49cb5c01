"""DataFrame -> DataFrame operators that compose Spark built-ins into reusable steps."""
