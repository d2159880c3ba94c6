from percase.cli import main

main()
