"""Column functions built from Spark built-ins: cleaning, hashing, exact measures."""
