"""Row-by-row reference implementations of the jobs, in plain Python and independent of the library.

Each function is named after its job and takes the stored tables. The rows it returns may have
more columns than the job's output, and may omit null columns.
"""
