"""Jobs: the station cleaning rules, feed conforming, loading and the analytics."""
