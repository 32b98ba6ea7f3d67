from trailmill.cli import main

main()
