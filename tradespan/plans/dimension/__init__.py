"""Jobs that build and publish the shop dimension, including its intermediate steps and variants."""
