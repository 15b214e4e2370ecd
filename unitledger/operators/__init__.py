"""General-purpose DataFrame operators that Spark lacks, designed so that no key's rows have to fit in one task."""
