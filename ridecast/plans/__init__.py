"""plans of ridecast."""
