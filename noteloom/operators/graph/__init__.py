"""Link graph algorithms, implemented as joins and aggregations over the edges."""
