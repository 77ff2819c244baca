from gaugeline.cli import main

main()
