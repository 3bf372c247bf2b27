from tallyband.cli import main

main()
