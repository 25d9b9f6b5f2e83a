"""DataFrame-to-DataFrame transformations: cleaning, reports, journeys, audits."""
