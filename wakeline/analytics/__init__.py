"""DataFrame transformations for analysing the feed, the store and vessel traffic."""
