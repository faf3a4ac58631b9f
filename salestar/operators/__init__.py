"""DataFrame-to-DataFrame operators: cleaning, numbering, star, marts, checks, profiles, reports."""
