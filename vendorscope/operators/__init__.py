"""DataFrame-to-DataFrame building blocks of the shortlist jobs and reports."""
