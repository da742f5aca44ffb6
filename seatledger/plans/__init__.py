"""Reports implemented as DataFrame transformations, organized by domain.

In each domain, `queries` binds the reports to a directory of input tables, `steps` exposes their
intermediate results, and `sql` provides the equivalent SQL for each report.
"""
