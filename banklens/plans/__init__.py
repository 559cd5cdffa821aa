"""DataFrame plans of the jobs, grouped by domain.  Each function takes DataFrames and returns a
lazy DataFrame; the ``*_SQL`` constants state the same result in SQL over tables registered
under their own names, used by the tests as an independent check."""
