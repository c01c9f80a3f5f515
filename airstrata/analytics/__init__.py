"""Air-quality analytics over the mart. Means are unweighted over mart rows unless stated otherwise."""
