"""``DataFrame -> DataFrame`` operators for cleaning, profiling and funnel analysis."""
