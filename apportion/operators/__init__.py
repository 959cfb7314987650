"""DataFrame transforms over a Dataset: allocation, reports, rule analyses,
integrity checks, feed audits and id assignment."""
