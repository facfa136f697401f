"""Writers for any path or URI that Spark can write to, including object stores."""
